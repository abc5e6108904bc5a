timezone('Africa/Cairo', timezone('UTC', $1))
