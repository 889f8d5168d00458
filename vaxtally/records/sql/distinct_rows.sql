SELECT DISTINCT * FROM vaccinations
