-- with: user_jump_detail
SELECT * EXCLUDE (kind) FROM user_jump_detail WHERE kind = 'timeout'
