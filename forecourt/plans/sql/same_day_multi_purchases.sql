SELECT person_name, phone, date AS sale_date, count(*) AS purchases, list_sort(list(model)) AS models
FROM sales GROUP BY person_name, phone, date HAVING count(*) >= 2
