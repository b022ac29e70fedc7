-- Each post with each district that holds it.
-- uses: posts
SELECT posts.*, district_id, city_pos
FROM posts JOIN districts ON lon BETWEEN west AND east AND lat BETWEEN south AND north
