SELECT * EXCLUDE (population) FROM population_users WHERE population = 'sample'
