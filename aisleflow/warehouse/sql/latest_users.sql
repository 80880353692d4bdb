SELECT * FROM user_states
