CASE
    WHEN region_name IN ('Valle d''Aosta', 'Liguria', 'Lombardia', 'Piemonte',
                         'Trentino-Alto Adige', 'Veneto', 'Friuli-Venezia Giulia',
                         'Emilia-Romagna', 'Toscana') THEN 'North'
    WHEN region_name IN ('Umbria', 'Marche', 'Lazio', 'Abruzzo', 'Molise', 'Campania', 'Puglia',
                         'Basilicata', 'Calabria') THEN 'South'
    WHEN region_name IN ('Sicilia', 'Sardegna') THEN 'Islands'
    ELSE 'Autonomous Provinces'
END
