"""Reports on watch time, audiences, gameplay and cards."""
