SELECT DISTINCT i94mode FROM arrivals
