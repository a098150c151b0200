"""The approximate distinct roots stay within the stated error of the exact count."""

from __future__ import annotations

from compare import duck
from regmart.plans import jobs

EXACT = """
SELECT _mes_referencia AS mes_referencia, nullif(trim(uf, ' '), '') AS uf, count(*) AS linhas,
  count(DISTINCT CASE WHEN length(nullif(trim(cnpj_raiz, ' '), '')) >= 8 THEN nullif(trim(cnpj_raiz, ' '), '')
                      ELSE lpad(nullif(trim(cnpj_raiz, ' '), ''), 8, '0') END) AS exato
FROM registry_establishments GROUP BY ALL
"""


def test_approx_roots_within_error(spark, sf001):
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck(sf001).execute(EXACT).fetchall()}
    got = {(r["mes_referencia"], r["uf"]): (r["linhas"], r["raizes_aprox"])
           for r in jobs.approx_snapshot_inventory(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, (rows, approx) in got.items():
        n_rows, n_exact = exact[key]
        assert rows == n_rows
        slack = 0.05 * n_exact if n_exact >= 1000 else 0.05 * n_exact + 5
        assert abs(approx - n_exact) <= slack, (key, approx, n_exact)
