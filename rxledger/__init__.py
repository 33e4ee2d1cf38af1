"""rxledger: a Spark warehouse for specialty-pharmacy prescription claims.

Raw claim, dispensing, patient, drug, prescriber and payer extracts are
cleansed, checked for integrity, merged into Parquet warehouse tables with an
audit trail, and reported on (spend, denials, payer mix, delivery times,
refill adherence, data quality), all as DataFrame functions built from Spark's
own expressions.
"""

__version__ = "0.1.0"
