"""The warehouse and the batch jobs that build, repair, update and publish it."""
