-- The count and share of each species per split.
SELECT split, species, count(*) AS samples, samples / sum(samples) OVER (PARTITION BY split) AS share
FROM flowers
GROUP BY split, species
