"""Principal-axis projection of the readings against NumPy on the collected complete rows."""

from __future__ import annotations

import numpy as np

from plantpulse.config import SENSOR_DOUBLES
from plantpulse.plans import ml as P
from plantpulse.plans.readings import readings


def test_pca_projection_matches_numpy(spark, tiny):
    cols = list(SENSOR_DOUBLES)
    got = {r["uid"]: (r["pc1"], r["pc2"]) for r in P.pca_projection(spark, tiny).collect()}
    rows = readings(spark, tiny).dropna(subset=cols).select("uid", *cols).collect()
    x = np.array([[r[c] for c in cols] for r in rows])
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False, bias=True))
    vecs = vecs[:, np.argsort(vals)[::-1]][:, :2]
    vecs = vecs * np.sign(vecs[np.argmax(np.abs(vecs), axis=0), range(2)])
    want = z @ vecs
    assert set(got) == {r["uid"] for r in rows}
    for r, w in zip(rows, want):
        assert np.allclose(got[r["uid"]], w, atol=1e-6)
