-- with: session_views
SELECT first(msg_id ORDER BY ts, msg_id) AS first_msg_id,
       mid,
       first(uid ORDER BY ts, msg_id) FILTER (uid IS NOT NULL) AS uid,
       min(ts) AS start_ts,
       max(ts) AS end_ts,
       count(*) AS views,
       first(page_id ORDER BY ts, msg_id) AS entry_page,
       last(page_id ORDER BY ts, msg_id) AS exit_page,
       coalesce(sum(during_time) FILTER (during_time >= 0), 0)::BIGINT AS dwell_ms
FROM session_views
GROUP BY mid, session
