"""Line sources and text report sinks."""
