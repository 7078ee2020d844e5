SELECT * FROM vehicles
