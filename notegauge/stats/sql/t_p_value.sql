-- The two-sided p-value of the enclosing row's t and freedom: the density of Student's t,
-- written over the angle atan(t / sqrt(freedom)), summed by the midpoint rule.
SELECT greatest(0, 1 - 2 * exp(lgamma((freedom + 1) / 2) - lgamma(freedom / 2)) / sqrt(pi())
    * angle * list_avg([pow(cos(angle * (i + 0.5) / 20000), freedom - 1) FOR i IN range(20000)]))
FROM (SELECT atan(abs(t) / sqrt(greatest(freedom, 1))) AS angle)
WHERE t IS NOT NULL AND freedom > 0
