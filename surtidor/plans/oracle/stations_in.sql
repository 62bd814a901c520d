-- Stations of municipality 'Villaclara' (exact name).
SELECT * FROM station_registry WHERE municipio = 'Villaclara'
