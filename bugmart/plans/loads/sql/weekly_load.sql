-- with: loaded_facts
SELECT * FROM loaded_facts
