"""DataFrame-to-DataFrame building blocks of the jobs: rollups, dashboards, drill-downs, links
and clicks, IP placement, intake, minting, sends, keyed folds and territories."""
