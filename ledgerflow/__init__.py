"""ledgerflow: a bank general-ledger warehouse built on Spark DataFrames.

The package loads semicolon-delimited ledger extracts into text tables, types
and upserts them, and builds the daily turnover and balance marts and the
monthly Form 101 trial balance with exact decimal arithmetic.  Every job is a
function from DataFrames to a DataFrame; reads and writes live at the edges
(``ledgerflow.sources``) and multi-step closes in ``ledgerflow.plans``.
"""

__version__ = "0.1.0"
