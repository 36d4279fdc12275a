"""reelspark: rating analytics and rating prediction on Apache Spark.

The library profiles user-item rating logs (users, movies, titles, genre
combinations, release years and calendar periods), builds reproducible
stratified hold-out splits that are safe from cold starts, derives
mean-based features, fits and compares baseline, blended and linear
predictors by RMSE, ingests raw ``::``-separated drops, merges catalogue
and rating updates, processes a rating event stream, and runs a
latent-factor study of a user cohort.  Every job is a Spark DataFrame plan;
only model-sized results (a 6x6 moment matrix, a few eigenvalues) reach the
driver.
"""

__version__ = "0.1.0"
