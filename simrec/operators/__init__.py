"""DataFrame operators of the pipeline: catalog cleaning, soups, TF-IDF, similarity search,
request handling and graph grouping."""
