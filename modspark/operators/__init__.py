"""``DataFrame -> DataFrame`` moderation operators."""
