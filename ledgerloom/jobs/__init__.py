"""Ready-made jobs over a folder of source tables.

Every job takes ``(spark, source_dir)`` -- ``source_dir`` holds one Parquet table
per source (``bank_txn_raw``, ``campaign_deposit_src`` ...) -- plus keyword
parameters, and returns a DataFrame.  Jobs that load tables write to a fresh
warehouse under the session's work folder (see ``ledgerloom.settings``) and
return what they wrote, read back from storage.
"""
