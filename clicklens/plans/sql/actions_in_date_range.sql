SELECT * FROM valid_actions WHERE date BETWEEN DATE '2025-03-10' AND DATE '2025-03-20'
