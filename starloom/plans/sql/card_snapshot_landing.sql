-- The landed snapshot read back: every catalogue row with all 49 fields unchanged.
SELECT * FROM card_catalogue
