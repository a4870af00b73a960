-- with: changes
SELECT * FROM changes WHERE type = 'insert'
