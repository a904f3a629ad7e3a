SELECT * FROM valid_actions
