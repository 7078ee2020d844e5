SELECT * FROM close_accidents
