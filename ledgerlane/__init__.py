"""Card-settlement data on Spark: load CSV transaction feeds into a normalized
store (merchants, batches, card types, transaction types, transactions), detect
replayed batches, and report on the store, in batch or as files arrive."""
