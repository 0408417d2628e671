SELECT * FROM post_overview
