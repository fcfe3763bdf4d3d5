"""encore: a Spark-native warehouse and analytics library for music-listening data.

It stages raw activity-log and song-catalogue JSON into typed tables, builds a star
schema (a songplays fact with users, songs, artists and time dimensions), appends
later batches safely, and answers listening, audience and catalogue questions with
Spark DataFrames.
"""

__version__ = "0.1.0"
