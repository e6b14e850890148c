"""Smoothing constants added to ratio denominators by the feature groups."""

from __future__ import annotations

EPS = 1e-6   # shares and velocities: x / (total + EPS)
EPS9 = 1e-9  # coefficients of variation, entropies and top-entity shares
