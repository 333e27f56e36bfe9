-- Banks by mean rating, moved towards the overall mean by the variances within and between banks.
WITH v AS (
    SELECT b.bank_name, f.rating FROM review_facts f JOIN bank_directory b ON f.bank_id = b.bank_id),
g AS (SELECT bank_name, count(*)::BIGINT AS n, avg(rating) AS m FROM v GROUP BY bank_name),
t AS (SELECT count(*) AS n_all, avg(rating) AS mean, count(DISTINCT bank_name) AS k FROM v),
w AS (SELECT sum((v.rating - g.m) ** 2) / nullif(any_value(t.n_all) - any_value(t.k), 0) AS within
      FROM v JOIN g USING (bank_name), t),
b AS (SELECT greatest(0, (sum(g.n * (g.m - t.mean) ** 2) - (any_value(t.k) - 1) * any_value(w.within))
                         / nullif(any_value(t.n_all) - sum(g.n * g.n) / any_value(t.n_all), 0)) AS spread
      FROM g, t, w),
fair AS (SELECT bank_name, n AS reviews, m AS avg_rating,
                coalesce(mean + (m - mean) * n * spread / nullif(n * spread + within, 0), m) AS fair_rating
         FROM g, t, w, b)
SELECT *, row_number() OVER (ORDER BY fair_rating DESC, avg_rating DESC, bank_name)::INT AS rank FROM fair
