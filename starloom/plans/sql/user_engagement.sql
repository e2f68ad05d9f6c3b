-- Each logged-in user's activity span, latest level, plays, sessions, page counts and churn.
SELECT TRY_CAST(userId AS BIGINT) AS user_id,
       make_timestamp(min(ts) * 1000) AS first_seen, make_timestamp(max(ts) * 1000) AS last_seen,
       first(level ORDER BY ts DESC NULLS LAST, sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST,
             level DESC NULLS LAST) AS level,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT sessionId) AS sessions,
       count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down,
       count(*) FILTER (WHERE page = 'Add to Playlist') AS playlist_adds,
       count(*) FILTER (WHERE page = 'Add Friend') AS friend_adds,
       count(*) FILTER (WHERE page = 'Roll Advert') AS adverts,
       count(*) FILTER (WHERE page = 'Submit Upgrade') AS upgrades,
       count(*) FILTER (WHERE page = 'Submit Downgrade') AS downgrades,
       count(*) FILTER (WHERE page = 'Error') AS errors,
       count(*) FILTER (WHERE page = 'Cancellation Confirmation') > 0 AS churned,
       make_timestamp(min(ts) FILTER (WHERE page = 'Cancellation Confirmation') * 1000) AS churned_at
FROM play_log
WHERE userId <> '' AND TRY_CAST(userId AS BIGINT) IS NOT NULL
GROUP BY TRY_CAST(userId AS BIGINT)
