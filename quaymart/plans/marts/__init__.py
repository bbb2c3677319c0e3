"""The five published reports: customers, lineitems, orders, suppliers and parts.

The reports do not deduplicate their source. On the raw layer every row counts, including duplicates and older
versions; on the processed layer each key counts once. Column names are kept for compatibility with downstream
queries: `mean_acctbal`, `mean_discount`, `mean_retailprice` and `mean_supplycost` are medians, `mean_tax` is a true
mean, and `unique_supplers_count` and `sum_extendprice` keep their legacy spelling.
"""
