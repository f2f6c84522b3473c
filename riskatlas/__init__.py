"""Risk-attributable mortality: harmonise four national sources, load a star schema, report.

Entry points: :mod:`riskatlas.jobs` (one function per named job),
:mod:`riskatlas.plans.etl` (refresh and reports) and ``python -m riskatlas``.
"""

__version__ = "0.1.0"
