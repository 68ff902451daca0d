"""Given names by gender and script.

Names that more often are another word before a capital letter, such as April, May or Will, are
left out; callers can pass lines of their own that have them.
"""

#: One line for each gender and script; a name stands in one line only.
GIVEN_NAMES = (
    """Aaliyah Abigail Ada Adela Adele Adriana Agata Agnes Agnieszka Aicha Aisha Aleksandra Alessandra
    Alessia Alexa Alexandra Alexis Alice Alicia Alina Alison Allison Alma Amal Amanda Amber Amelia Amélie
    Amina Amy Ana Anastasia Andrea Angela Angelica Angelika Angelina Anika Anita Anja Anke Ann Anna Anne
    Annette Annika Antje Antonia Anya Ariana Ashley Astrid Audrey Aurora Ava Ayesha Ayşe Barbara Beata
    Beate Beatrice Beatriz Becky Bella Bernadette Bertha Beth Bethany Betty Beverly Bianca Birgit Birgitta
    Bonnie Brenda Bridget Brigitte Britta Brittany Camila Camilla Camille Candice Carina Carla Carmen Carol
    Carole Caroline Carolyn Carrie Cassandra Catalina Catarina Catherine Cathy Cecilia Céline Charlotte
    Chantal Chelsea Cheryl Chiara Chloe Chloé Christa Christiane Christina Christine Cindy Claire Clara
    Claudia Colleen Concepción Connie Constance Corinna Cornelia Courtney Cristina Crystal Cynthia Dagmar
    Daisy Dana Daniela Danielle Daria Deborah Debbie Debra Deepika Delphine Denise Diana Diane Dolores Donna
    Dora Doris Dorota Dorothea Dorothy Ebru Edith Eileen Elaine Eleanor Elena Eleonora Elif Elisa Elisabeth
    Elise Eliza Elizabeth Élodie Elke Ella Ellen Elsa Elvira Emilia Emilie Émilie Emily Emine Emma Erica
    Erika Erin Esmeralda Esperanza Estelle Esther Eugenia Eunice Eva Eve Evelyn Ewa Fatima Fatma Federica
    Felicia Fernanda Fiona Florence Frances Francesca Françoise Franziska Frida Frieda Gabriela Gabriele
    Gabrielle Gail Gemma Geneviève Georgina Geraldine Gerda Gertrude Gina Gisela Giulia Gloria Grace
    Graciela Greta Gudrun Guadalupe Hannah Hanna Harriet Heather Hedwig Heidi Heike Helen Helena Helene
    Hélène Helga Henrietta Hilary Hilda Hildegard Ida Ilaria Ilse Imani Ines Inés Ingeborg Ingrid Irena Irene
    Iris Irma Isabel Isabella Isabelle Ivana Jacqueline Jaime Jana Jane Janet Janice Janine Jasmine Jeanne
    Jeannette Jennifer Jenny Jessica Jill Joan Joana Joanna Joanne Jocelyn Johanna Josefina Josephine Joyce
    Juana Juanita Judith Judy Julia Juliana Julie Juliette Jutta Kamala Karen Karin Karina Karla Karolina
    Katarzyna Kate Katharina Katherine Kathleen Kathryn Kathy Katie Katja Katrin Kavita Kayla Keiko Kelly
    Kerstin Kim Kimberly Kirsten Klara Kristen Kristin Kristina Krystyna Lakshmi Lara Larissa Latoya Laura
    Lauren Laurence Layla Lea Léa Leah Leila Lena Leonie Leslie Leticia Lidia Lieselotte Lilian Lillian Lily
    Lina Linda Lindsay Lisa Liselotte Livia Lois Lola Loretta Lori Lorraine Louisa Louise Lourdes Lucia Lucía
    Lucie Lucille Lucy Luisa Luise Luz Lydia Lynn Mackenzie Madeleine Madeline Madison Magda Magdalena
    Małgorzata Manon Manuela Marcella Marcia Margaret Margarita Margherita Margot Marguerite Maria María
    Mariam Marian Mariana Marianne Marie Marilyn Marina Marion Marisa Marisol Marjorie Marlene Marta Martha
    Martina Martine Mary Maryam Mathilde Matilda Maureen Maya Megan Mei Melanie Melinda Melissa Mercedes
    Meredith Michaela Michele Michelle Mildred Mina Minnie Miranda Miriam Molly Mona Monica Mónica Monika
    Monique Nadia Nadine Nadja Nancy Naomi Natalia Natalie Natasha Nathalie Nelly Nia Nicola Nicole Nina
    Noemi Nora Noor Norma Océane Odette Olga Olivia Olympia Ottilie Paloma Pamela Patrice Patricia Paula
    Paulina Pauline Peggy Penelope Petra Phoebe Phyllis Pilar Pooja Priscilla Priya Rachel Ramona Raquel
    Rebecca Regina Regine Renata Renate Renée Rita Roberta Rocío Romina Rosa Rosalie Rosario Rose Rosemarie
    Rosemary Roxanne Ruth Sabine Sabrina Sakura Sally Salma Samantha Sandra Sara Sarah Saskia Selena Selina
    Shannon Sharon Sheila Shirley Sibylle Sigrid Silke Silvia Simona Simone Sofia Sofía Sonia Sonja Sophia
    Sophie Stacey Stacy Stefanie Stella Stephanie Stéphanie Sue Sunita Susan Susana Susanna Susanne Suzanne
    Svenja Svetlana Sylvia Sylvie Tamara Tania Tanja Tanya Tara Tatiana Teresa Thea Theresa Thérèse Tiffany
    Tina Tracy Trinity Ulrike Ursula Ute Valentina Valeria Valerie Valérie Vanessa Vera Verena Veronica
    Veronika Véronique Vicki Victoria Viktoria Violeta Virginia Virginie Vivian Waltraud Wanda Wendy
    Wilhelmina Wilma Ximena Yasmin Yolanda Yoko Yuki Yvette Yvonne Zainab Zeynep Zoe Zoé Zofia Zuzanna""",
    """Aaron Abdul Abdullah Abel Abraham Achim Adam Adem Adolf Adrian Adrián Adrien Ahmad Ahmed Ahmet Akira
    Alain Alan Albert Alberto Aldo Alejandro Aleksander Alessandro Alex Alexander Alexandre Alfonso Alfred
    Alfredo Ali Allan Allen Alvaro Álvaro Alvin Amir Amit Anders Andre André Andreas Andrei Andrés Andrew
    Andrzej Andy Ángel Angelo Anil Anthony Antoine Anton Antonio António Armando Arnaud Arne Arnold Arthur
    Artur Arturo Arun Ashok Aurélien Axel Barry Bartosz Bastian Ben Benedikt Benjamin Benoît Bernard
    Bernardo Bernd Bernhard Bert Bill Bilal Björn Bob Bobby Boris Brad Bradley Brandon Brendan Brent Brett
    Brian Bruce Bruno Bryan Burkhard Byron Caleb Calvin Cameron Carl Carlo Carlos Cedric Cédric Cem César
    Chad Charles Charlie Chris Christian Christoph Christophe Christopher Claude Claudio Claus Clayton
    Clément Clifford Clive Clyde Colin Connor Conrad Corey Craig Curtis Damien Dan Daniel Daniele Danny Dario
    Darren Darryl Dave David Davide Dean Denis Dennis Derek Detlef Diego Dieter Dietmar Dietrich Dimitri Dirk
    Domenico Dominic Dominik Dominique Don Donald Doug Douglas Duncan Dustin Dwayne Dwight Dylan Eberhard
    Eckhard Ed Eddie Edgar Edmund Eduard Eduardo Edward Edwin Egon Elias Elijah Elliott Elmar Emanuel Emil
    Emilio Emmanuel Emre Enrico Enrique Eric Erich Erik Ernest Ernesto Ernst Erwin Esteban Ethan Étienne
    Eugen Eugene Evan Fabian Fabien Fabio Fabrice Farid Federico Felipe Felix Félix Ferdinand Fernando
    Filip Filippo Florian Francesco Francis Francisco Franck Franco François Frank Franklin Franz Fred
    Frédéric Frederick Frederik Friedhelm Friedrich Fritz Gabriel Gareth Gary Gaston Gavin Geoffrey Georg
    George Georges Gerald Gérard Gerardo Gerd Gerhard Gernot Gert Giacomo Gilbert Gilles Giorgio Giovanni
    Giulio Giuseppe Glenn Gonzalo Gordon Götz Graham Greg Gregor Gregory Grégory Grzegorz Guido Guillaume
    Guillermo Gunnar Günter Günther Gustav Gustavo Guy Hakan Hamid Hannes Hans Harald Harold Harry Hartmut
    Harvey Hasan Hassan Hector Héctor Heiko Heiner Heinrich Heinz Helmut Hendrik Henri Henrik Henry Herbert
    Hermann Herman Hiroshi Holger Horst Howard Hubert Hugh Hugo Hussein Ian Ibrahim Ignacio Igor Ingo Isaac
    Ismail István Ivan Iván Jack Jackson Jacob Jacques Jakob Jakub Jamal James Jamie Jan Janusz Jared Jason
    Javier Jay Jean Jeff Jeffrey Jens Jeremy Jérôme Jerome Jerry Jesse Jesús Jim Jimmy Jin Joachim João
    Joaquín Jochen Joe Joel Joël Johan Johann Johannes John Johnny Jon Jonas Jonathan Jörg Jorge José Josef
    Joseph Josh Joshua Juan Jukka Jules Julian Julien Julio Jun Jürgen Justin Kai Karl Karsten Kazuo Keith Ken
    Kenneth Kenji Kevin Khaled Klaus Knut Konrad Konstantin Krzysztof Kumar Kurt Kyle Lars Larry Laurent
    Lawrence Lee Leif Leo León Leon Leonard Leonardo Leroy Lewis Liam Linus Lionel Lloyd Logan Loïc Lorenzo
    Lothar Louis Luc Luca Lucas Ludovic Ludwig Luigi Luis Lukas Luke Lutz Maciej Magnus Mahmoud Manfred
    Manuel Marc Marcel Marcello Marcin Marco Marcos Marcus Marek Mariano Mario Mark Marko Markus Marshall
    Martin Martín Marvin Massimo Mateo Mateusz Mathias Mathieu Mats Matt Matteo Matthew Matthias Matthieu
    Maurice Max Maxime Maximilian Mehmet Michael Michał Michel Miguel Mikael Mike Milan Milton Mohamed
    Mohammad Mohammed Moritz Morris Moses Muhammad Murat Mustafa Nathan Nathaniel Neil Nicholas Nick Nicolas
    Nicolás Niels Nigel Nikhil Nikolai Nikolaus Nils Noah Noel Norbert Norman Olaf Ole Oleg Oliver Olivier
    Omar Orlando Oscar Óscar Oskar Osman Oswald Otto Owen Pablo Paolo Pascal Patrick Paul Paulo Pavel Paweł
    Pedro Peter Petr Phil Philip Philipp Philippe Phillip Pierre Piet Pieter Pietro Piotr Quentin Rafael
    Raimund Rainer Raj Rajesh Ralf Ralph Ramón Randall Randy Raoul Raphaël Rashid Raúl Ravi Ray Raymond
    Reinhard Reinhold Rémi René Ricardo Riccardo Richard Rick Rob Robert Roberto Robin Rodney Rodrigo Roger
    Roland Rolf Roman Romain Ron Ronald Rory Ross Roy Rubén Rüdiger Rudolf Rudolph Rupert Russell Ryan Salvador
    Salvatore Sam Samir Samuel Sandeep Sanjay Santiago Scott Sean Sébastien Sebastian Sebastián Serge Sergio
    Seth Shane Shaun Shawn Siegfried Sigmund Simon Stanislaw Stanley Stefan Stefano Steffen Stephan Stéphane
    Stephen Steve Steven Stuart Sunil Sven Sylvain Tadeusz Takashi Tariq Ted Terence Terry Theo Theodor
    Theodore Thibault Thierry Thomas Thorsten Tiago Till Tim Timo Timothy Tobias Todd Tom Tomás Tomasz Tommy
    Toni Tony Torsten Travis Trevor Troy Tyler Udo Ulf Ulrich Umberto Uwe Valentin Víctor Victor Viktor
    Vijay Vincent Vincenzo Vikram Vladimir Volker Waldemar Wallace Walter Warren Wayne Wei Werner Wesley
    Wilfried Wilhelm William Willi Willy Winfried Winston Wojciech Wolfgang Wolfram Xavier Yann Yannick
    Yasser Yosef Youssef Yusuf Yves Zachary Zbigniew""",
    """Александра Алёна Алина Алиса Алла Анастасия Ангелина Анна Антонина Валентина Валерия Варвара Вера
    Вероника Виктория Галина Дарья Диана Ева Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина
    Карина Кира Клавдия Ксения Лариса Лидия Людмила Маргарита Марина Мария Марья Милана Надежда Наталия
    Наталья Нина Оксана Олеся Ольга Полина Раиса Регина Римма Светлана София Софья Таисия Тамара Татьяна
    Ульяна Юлия Яна""",
    """Александр Алексей Анатолий Андрей Антон Аркадий Артём Артур Богдан Борис Вадим Валентин Валерий
    Василий Виктор Виталий Владимир Владислав Всеволод Вячеслав Геннадий Георгий Герман Глеб Григорий Даниил
    Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Лев Леонид Максим Матвей Михаил Никита
    Николай Олег Павел Пётр Роман Руслан Семён Сергей Станислав Степан Тимофей Тимур Фёдор Эдуард Юрий Яков
    Ярослав""",
)
