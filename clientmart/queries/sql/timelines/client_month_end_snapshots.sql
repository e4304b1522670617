SELECT * RENAME (state_date AS month_end) FROM end_of_day_states WHERE state_date = last_day(state_date)
