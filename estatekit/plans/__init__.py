"""Plans: the mart (staging, dimensions, fact), reports and analyses."""
