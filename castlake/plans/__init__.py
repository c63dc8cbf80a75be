"""Data models (staging views, film mart and title lookup) and the jobs that publish them."""
