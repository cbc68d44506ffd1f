"""DataFrame transformations that turn raw reports into floor price schedules."""
