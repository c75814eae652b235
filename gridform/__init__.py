"""gridform: college-football feature pipelines as Spark DataFrame plans.

The package turns schedules, betting quotes, play-by-play rows and stored
rating pages into game summaries, efficiency metrics, preseason priors and
weekly opponent-adjusted ratings.  Every season runs in one Spark plan.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
