SELECT * FROM rated_only_interactions
