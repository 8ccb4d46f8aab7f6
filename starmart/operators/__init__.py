"""DataFrame operators: each takes DataFrames and returns a lazy DataFrame.

None of them collects data to the Spark driver or puts an unbounded group
into a single task: global ranks are computed from value buckets, group
totals are aggregated and joined back, and whole-table statistics are
attached as scalar subqueries.
"""
