"""DataFrame operators: parsing and cleaning, profiles, reports, words,
messages, clustering, distributed ranking and input parallelism."""
