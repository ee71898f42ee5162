SELECT author_id, min(created_at) AS first_time, max(created_at) AS last_time,
       arg_min(followers, (created_at, post_id)) AS first_followers,
       arg_max(followers, (created_at, post_id)) AS last_followers,
       arg_max(followers, (created_at, post_id)) - arg_min(followers, (created_at, post_id)) AS change,
       max(followers) AS peak_followers
FROM distinct_p WHERE author_id IS NOT NULL AND followers IS NOT NULL GROUP BY author_id
