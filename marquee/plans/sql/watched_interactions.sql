SELECT * FROM watched_interactions
