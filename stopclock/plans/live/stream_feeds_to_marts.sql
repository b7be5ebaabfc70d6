-- uses: train_feed_ingest, bus_feed_ingest
WITH raw_train_arrivals AS (FROM train_feed_ingest), raw_bus_predictions AS (FROM bus_feed_ingest)
FROM ${headway_stats}
