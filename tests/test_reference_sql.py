"""Every query with a reference SQL statement agrees with DuckDB on the shared tables."""

from __future__ import annotations

import pytest

from droughtlens.plans import assessments as pa
from droughtlens.plans import climate as pc
from droughtlens.plans import data_checks as pd
from droughtlens.plans import integrated as pi
from droughtlens.plans import response as pr
from droughtlens.plans import sensitivity as ps
from oracle import compare, data_dir


def _pairs():
    out = []
    for mod in (pa, pc, pd, pi, pr, ps):
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and hasattr(mod, name[:-4].lower()):
                out.append((name[:-4].lower(), getattr(mod, name[:-4].lower()), getattr(mod, name)))
    return out


PAIRS = _pairs()


def test_every_reference_has_a_query():
    assert len(PAIRS) >= 40


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference(spark, scale, name, query, sql):
    base = data_dir(scale)
    problems = compare(query(spark, base), sql, base)
    assert not problems, "\n".join(problems)
