-- Every distinct version of each logged-in user, any page.
SELECT DISTINCT CAST(userId AS BIGINT) AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level
FROM play_log WHERE userId <> ''
