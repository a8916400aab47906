-- dim_year: Observed start years with their 1 January date.
SELECT DISTINCT YearStart, make_date(YearStart, 1, 1) AS Date,
       CAST(year(make_date(YearStart, 1, 1)) AS INTEGER) AS Year
FROM indicator_obs
