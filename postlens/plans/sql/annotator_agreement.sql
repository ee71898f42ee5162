SELECT annotator, count(*) AS labels, count(*) FILTER (WHERE v.label = g.gold) AS agreed,
       (count(*) FILTER (WHERE v.label = g.gold))::DOUBLE / count(*) AS agreement
FROM votes v JOIN gold g USING (post_id) GROUP BY annotator
