regexp_replace(regexp_replace(lower(strip_accents(region_name)), '[^a-z]', '', 'g'), '^regione', '')
