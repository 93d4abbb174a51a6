SELECT
    nc AS control_users,
    nt AS treatment_users,
    cc AS control_converted,
    ct AS treatment_converted,
    pt / nullif(pc, 0) - 1 AS relative_lift,
    (pt - pc) / nullif(sqrt(p * (1 - p) * (1 / nullif(nc, 0) + 1 / nullif(nt, 0))), 0) AS z_score,
    (nt - nc) ** 2 / nullif(nt + nc, 0) AS split_chi_square
FROM (
    SELECT
        count(*) FILTER (variant = 'control') AS nc,
        count(*) FILTER (variant = 'treatment') AS nt,
        count(*) FILTER (variant = 'control' AND converted) AS cc,
        count(*) FILTER (variant = 'treatment' AND converted) AS ct,
        cc / nullif(nc, 0) AS pc,
        ct / nullif(nt, 0) AS pt,
        (cc + ct) / nullif(nc + nt, 0) AS p
    FROM user_variants
    WHERE variants = 1
)
