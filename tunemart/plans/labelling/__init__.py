"""Label tracks with a melody category learned from audio features and a topic from lyrics."""
