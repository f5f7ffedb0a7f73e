"""pricewell: Spark jobs that clean scraped house listings, report on them, fit and
rank price models, score new listings, and check and forecast daily store-item sales.

Subpackages: `functions` (column rules and metrics), `operators` (DataFrame
operators), `models` (feature preparation, MLlib candidates, blending,
importance), `sources` (CSV, zipped-CSV and Feather readers and writers),
`plans` (runnable jobs over a folder of tables) and `streaming`
(restartable streaming jobs and keyed incremental loads).
"""
