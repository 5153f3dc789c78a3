"""Named jobs: each is ``job(spark, data_dir) -> DataFrame`` over the tables of one data folder."""
