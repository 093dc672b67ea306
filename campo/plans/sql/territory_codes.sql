-- Distinct municipality codes with the number of list rows carrying each.
SELECT cd_mun, count(*) AS n_listed FROM municipalities GROUP BY cd_mun
