"""DuckDB SQL equivalents of the queries in :mod:`plumecast.plans.drift`."""

from collections.abc import Sequence

from plumecast.operators.features import FEATURES
from plumecast.plans.common_sql import (
    PERIOD,
    expand_template,
    finite,
    equal_width_bins,
    unpivot_columns,
    rank_by,
)
from plumecast.settings import BATCHES, CHANNELS

STATUS = (
    "CASE WHEN psi >= 0.25 THEN 'ALERT' WHEN psi >= 0.10 THEN 'WARNING' ELSE 'OK' END"
)


def build_drift_ctes(
    source: str, group_expr: str, columns: Sequence[str], period_expr: str = PERIOD
) -> str:
    """Build a WITH clause whose ``psi``, ``ks`` and ``js`` CTEs have one row per ``(grp, variable, batch)``."""
    keys = "grp, variable, batch"
    return f"""
    WITH sample AS (SELECT {group_expr} AS grp, variable, {period_expr} AS period, {finite("value")} AS value
                    FROM {unpivot_columns(source, columns, "variable")}),
    reference AS (
        SELECT grp, variable, count(*) AS n, list(value ORDER BY value) AS v, avg(value) AS mean_reference
        FROM sample WHERE period = 'reference' AND value IS NOT NULL GROUP BY ALL),
    deciles AS (
        SELECT DISTINCT grp, variable, v[i] + (coalesce(v[i + 1], v[i]) - v[i]) * ((n - 1) * k % 10 / 10) AS edge
        FROM (SELECT *, (n - 1) * k // 10 + 1 AS i FROM reference, range(11) t(k))),
    edges AS (SELECT grp, variable, list(edge ORDER BY edge)[2:-2] AS inner_edges FROM deciles GROUP BY ALL),
    sizes AS (
        SELECT {keys}, coalesce(n, 0) AS n_reference, n_batch, mean_reference, mean_batch
        FROM (SELECT grp, variable, period AS batch, count(value) AS n_batch, avg(value) AS mean_batch
              FROM sample WHERE period <> 'reference' GROUP BY ALL)
        LEFT JOIN reference USING (grp, variable)),
    pooled AS (
        SELECT {keys}, n_reference, n_batch, value,
            count(*) FILTER (period = 'reference') AS r, count(*) FILTER (period = batch) AS b
        FROM sizes JOIN sample USING (grp, variable)
        WHERE period IN ('reference', batch) AND value IS NOT NULL AND least(n_reference, n_batch) >= 2
        GROUP BY {keys}, n_reference, n_batch, value),
    decile_shares AS (
        SELECT {keys}, len(inner_edges) = 0 AS degenerate,
            len(list_filter(inner_edges, lambda e: value >= e - 1e-9)) AS bin_no,
            greatest(sum(r) / max(n_reference), 0.0001) AS p, greatest(sum(b) / max(n_batch), 0.0001) AS q
        FROM pooled JOIN edges USING (grp, variable) GROUP BY 1, 2, 3, 4, 5),
    psi AS (
        SELECT *, {STATUS} AS status FROM sizes
        LEFT JOIN (SELECT {keys}, degenerate, sum((q - p) * ln(q / p)) AS psi FROM decile_shares GROUP BY ALL)
        USING ({keys})),
    gaps AS (
        SELECT *, abs(sum(r) OVER w / n_reference - sum(b) OVER w / n_batch) AS gap, lead(value) OVER w - value AS width
        FROM pooled WINDOW w AS (PARTITION BY {keys} ORDER BY value)),
    ks AS (
        SELECT *, ks * sqrt(n_reference * n_batch / (n_reference + n_batch)) AS z,
            2 * list_sum(list_transform(range(1, 201), lambda k: pow(-1, k - 1) * exp(-2 * k * k * z * z))) AS tail,
            CASE WHEN z < 0.2 THEN 1 WHEN tail < 1e-300 THEN 0 ELSE tail END AS p_value, p_value < 0.05 AS significant
        FROM sizes LEFT JOIN (SELECT {keys}, max(gap) AS ks, coalesce(sum(gap * width), 0) AS wasserstein
                              FROM gaps GROUP BY ALL) USING ({keys})),
    even_shares AS (
        SELECT {keys}, len(list_filter(range(1, 10), lambda i: value >= low + (high - low) * i / 10 - 1e-9)) AS bin_no,
            (sum(r) + 1e-10) / (max(n_reference) + 1e-9) AS p, (sum(b) + 1e-10) / (max(n_batch) + 1e-9) AS q
        FROM (SELECT *, min(value) OVER w AS low, max(value) OVER w AS high
              FROM pooled WINDOW w AS (PARTITION BY {keys}))
        WHERE low < high GROUP BY 1, 2, 3, 4),
    every_even_bin AS (
        SELECT {keys}, coalesce(p, 1e-10 / (n_reference + 1e-9)) AS p, coalesce(q, 1e-10 / (n_batch + 1e-9)) AS q
        FROM (SELECT *, unnest(range(10)) AS bin_no FROM sizes SEMI JOIN even_shares USING ({keys}))
        LEFT JOIN even_shares USING ({keys}, bin_no)),
    js AS (
        SELECT *, CASE WHEN least(n_reference, n_batch) >= 2 THEN sqrt(greatest(divergence, 0)) END AS js FROM sizes
        LEFT JOIN (SELECT {keys}, sum(p * log2(2 * p / (p + q)) + q * log2(2 * q / (p + q))) / 2 AS divergence
                   FROM every_even_bin GROUP BY ALL) USING ({keys}))"""


_BY_SITE_AND_CHANNEL = build_drift_ctes("readings", "site_id", CHANNELS)
_CHANNEL_ROW = "grp AS site_id, batch, variable AS channel, n_reference, n_batch"

DRIFT_PSI = f"{_BY_SITE_AND_CHANNEL} SELECT {_CHANNEL_ROW}, psi, status FROM psi"

DRIFT_KS = (
    f"{_BY_SITE_AND_CHANNEL} SELECT {_CHANNEL_ROW}, ks, p_value, significant FROM ks"
)

DRIFT_WASSERSTEIN = f"{_BY_SITE_AND_CHANNEL} SELECT {_CHANNEL_ROW}, wasserstein, mean_reference, mean_batch FROM ks"

DRIFT_JENSEN_SHANNON = f"{_BY_SITE_AND_CHANNEL} SELECT {_CHANNEL_ROW}, js FROM js"

FEATURE_DRIFT_REPORT = f"""
{build_drift_ctes("feature_rows", "0", FEATURES)}
SELECT batch, variable AS feature, psi, status, degenerate IS TRUE AS degenerate, ks, p_value, significant, wasserstein,
    js, psi.mean_reference, psi.mean_batch, {rank_by("psi", "variable", "batch")} AS rank_no
FROM psi JOIN ks USING (variable, batch) JOIN js USING (variable, batch)
"""

DRIFT_SUMMARY = f"""
{build_drift_ctes("feature_rows", "site_id", FEATURES)}
SELECT grp AS site_id, batch,
    CASE WHEN max(psi) >= 0.25 THEN 'ALERT' WHEN max(psi) >= 0.10 THEN 'WARNING' ELSE 'OK' END AS status,
    max(psi) FILTER (place = 1) AS max_psi, max(variable) FILTER (place = 1 AND psi IS NOT NULL) AS top_feature,
    coalesce(list(variable ORDER BY place) FILTER (psi >= 0.25), []) AS alert_features,
    coalesce(list(variable ORDER BY place) FILTER (psi >= 0.10 AND psi < 0.25), []) AS warning_features
FROM (SELECT *, {rank_by("psi", "variable", "grp, batch")} AS place FROM psi) GROUP BY grp, batch
"""

PSI_BY_BATCH = f"""
{build_drift_ctes("feature_rows", "station_id", FEATURES)}
SELECT grp AS station_id, variable AS feature, {expand_template("max(psi) FILTER (batch = '@') AS psi_@", BATCHES)},
    max(psi) AS max_psi
FROM (SELECT DISTINCT grp, variable FROM sample) LEFT JOIN psi USING (grp, variable) GROUP BY grp, variable
"""

FREEZE_REFERENCE_BINS = f"""
{_BY_SITE_AND_CHANNEL}
SELECT grp AS site_id, variable AS channel, i::INT AS bin_no, inner_edges[i] AS lower_edge,
    inner_edges[i + 1] AS upper_edge,
    len(list_filter(v, lambda x: (x < inner_edges[i] - 1e-9 OR x >= inner_edges[i + 1] - 1e-9) IS NOT TRUE))
        AS n_values,
    n_values / n AS share
FROM (SELECT *, unnest(range(len(inner_edges) + 1)) AS i FROM edges) JOIN reference USING (grp, variable) WHERE n >= 2
"""

_FEATURE_VALUES = f"""(SELECT {PERIOD} AS period_name, feature, value FROM {unpivot_columns("feature_rows", FEATURES, "feature")}
    WHERE ts >= '2004-03-10')"""

DENSITY_BY_PERIOD = f"""
SELECT *, n_values / (sum(n_values) OVER (PARTITION BY period_name, feature) * (upper_edge - lower_edge)) AS density
FROM (SELECT period_name, feature, bin_no, lower_edge, upper_edge, count(value) AS n_values
      FROM {equal_width_bins(_FEATURE_VALUES, "period_name, feature", 40)} GROUP BY ALL)
"""

_SHIP_YEAR = "CASE WHEN year(l_shipdate) < 1998 THEN 'reference' ELSE year(l_shipdate)::VARCHAR END"

DRIFT_ANY_TABLE = f"""
{build_drift_ctes("lineitem", "0", ["l_quantity", "l_extendedprice", "l_discount", "l_tax"], _SHIP_YEAR)}
SELECT batch::INT AS ship_year, variable AS variable_name, n_reference, n_batch, psi, status FROM psi
"""
