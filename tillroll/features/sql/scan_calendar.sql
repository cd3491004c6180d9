-- uses: kept_scans
SELECT id, createdAt::DATE AS "Date",
       CASE WHEN createdAt = date_trunc('second', createdAt) THEN strftime(createdAt, '%H:%M:%S')
            ELSE strftime(createdAt, '%H:%M:%S.%f') END AS "Time",
       year(createdAt)::INT AS "Year", monthname(createdAt) AS Month_Number,
       monthname(createdAt) || '-' || year(createdAt) AS Month_Year,
       weekofyear(createdAt)::INT AS Week_Number, dayname(createdAt) AS Day_of_Week
FROM kept_scans
