-- uses: post_hits
SELECT seq, city_pos, city, screen_name, protected, lon, lat, is_first FROM post_hits
