"""settlekit: turn raw payment, bank-statement and courier feeds into reconciliation records.

Every job is a Spark DataFrame transformation. Raw feeds arrive as text exactly as partners
sent them; the jobs clean amounts and dates, classify rows into services, derive match keys
and fees, and write one canonical record set per service, in batch or incrementally.
"""

__version__ = "0.1.0"
