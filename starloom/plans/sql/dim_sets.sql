-- Distinct set attributes of the catalogue.
SELECT DISTINCT set_id, "set", set_name, set_type FROM card_catalogue
