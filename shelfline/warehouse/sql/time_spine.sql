SELECT DATE '2024-01-01' + n::INT AS date_day FROM range(3650) days(n)
