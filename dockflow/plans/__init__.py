"""Jobs over a folder of feeds: the first load, the incremental refresh and
every report, each a function of (spark, folder) returning a DataFrame."""
