"""washlens: wash-trade analytics over token-transfer ledgers, written as Spark DataFrame jobs.

A ledger is a DataFrame of transfers (see ``washlens.sources.ledger.LEDGER_SCHEMA``). Every
operator takes DataFrames and returns DataFrames; only ``washlens.sources`` and the jobs in
``washlens.plans`` touch storage.

Modules:
  operators.timeline  positions of transfers in each token's time order, chain checks
  operators.pairs     the pair table (one row per token and seller), histories, the detector
  operators.reports   flag counts, shares, coverage, rankings, scorecards, quality checks
  operators.values    price movement across repeat sales
  operators.cleaning  first-arrival dedup, late-delivery merge, flags that cleaning or late rows change
  functions.keys      hash identifiers and the timeline order
  functions.ranking   exact global ranking and top-k
  sources.ledger      ledger schema, readers and versioned writers
  sources.feed        typed reading of the raw JSON Lines feed with a quarantine
  plans.jobs          end-to-end jobs that write the reports and return a summary
  plans.refresh       report state kept current per delivery
  plans.runs          each analysis over a folder of Parquet tables
  streaming.reports   Structured Streaming of deliveries into the report state
"""
