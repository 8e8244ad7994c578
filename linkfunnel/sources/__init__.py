"""Where data comes from and goes: campaign tables, customer CSV files, shared run folders,
Parquet versions and the send-month partition layout of the fact."""
